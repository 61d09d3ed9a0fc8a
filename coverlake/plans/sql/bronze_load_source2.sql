SELECT * FROM source2
