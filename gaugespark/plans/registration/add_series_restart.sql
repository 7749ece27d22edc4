-- uses: registered_series
WITH old AS (
    SELECT site_id, count(DISTINCT object_id) AS objects, count(point_id) AS points, max(tree_index) AS top
    FROM objects LEFT JOIN points USING (object_id) WHERE site_id IS NOT NULL GROUP BY site_id
)
SELECT site_id, objects + count(*) FILTER (NOT reused) AS object_count, points + count(request_id) AS point_count,
       count(*) FILTER (NOT reused) AS objects_added, count(request_id) AS points_added,
       greatest(top, max(tree_index)) AS max_tree_index
FROM old LEFT JOIN registered_series USING (site_id) GROUP BY site_id, objects, points, top
