SELECT DISTINCT lat, lon FROM records WHERE usable
