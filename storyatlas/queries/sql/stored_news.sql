SELECT * FROM news WHERE origin = 'stored'
