SELECT * FROM categorised
