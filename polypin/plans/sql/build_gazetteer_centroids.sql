SELECT * FROM gazetteer_centroids
