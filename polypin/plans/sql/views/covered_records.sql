SELECT layer, id, records.* FROM covering JOIN records USING (lat, lon)
