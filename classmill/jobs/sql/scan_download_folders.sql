-- The size and hashes of every stored file.
SELECT assignment_id, login, path, login = 'origin' AS is_origin, octet_length(content) AS n_bytes,
       sha1(encode('blob ' || octet_length(content)) || '\x00'::BLOB || content) AS git_sha, md5(content) AS md5
FROM stored_files
