SELECT DISTINCT point_id, ts, value FROM samples
