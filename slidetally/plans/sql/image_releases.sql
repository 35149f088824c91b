SELECT * FROM entities WHERE component = 'ImagingLevel2'
