SELECT
    file_id,
    object_name,
    octet_length(content) AS size_bytes,
    sha256(content) AS source_sha256,
    count() OVER (PARTITION BY content) AS copies,
    min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM source_files
WHERE content IS NOT NULL
