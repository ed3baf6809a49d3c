-- The clients that are not deleted; region is the region's name, or its id if it is unknown.
SELECT a.*, r.nom_region, coalesce(r.nom_region, a.region_id::VARCHAR) AS region
FROM assures a LEFT JOIN regions r USING (region_id)
WHERE date_suppression IS NULL
