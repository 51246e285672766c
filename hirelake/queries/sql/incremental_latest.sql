SELECT * FROM ${curate}
