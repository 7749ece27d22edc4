-- uses: identified_objects
SELECT o.*, p.point_id FROM identified_objects o JOIN points p USING (object_id)
