-- Every object of the well-formed snapshot files, and whether its folder holds no malformed one.
SELECT
    file_path, landed_at, unnest(objects) AS record,
    folder NOT IN (SELECT folder FROM checked_files WHERE objects IS NULL) AS accepted
FROM checked_files
