SELECT * FROM centroid_table
