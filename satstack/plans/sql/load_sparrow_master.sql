SELECT * FROM export_rows WHERE source = 'Sparrow'
