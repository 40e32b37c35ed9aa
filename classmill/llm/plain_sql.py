"""Reference queries in DuckDB SQL. Tests compare each job's output against them."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path,
       arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
GROUP BY u.row_no, u.page_id, u.host, u.path
"""

INFILL_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256(concat('7:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
),
cut AS (
    SELECT doc_id, whole, n,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
           coalesce(array_to_string(lines[1:first_cut], ''), '') AS prefix,
           coalesce(array_to_string(lines[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(lines[second_cut + 1:n], ''), '') AS suffix,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

# DuckDB has no CRC-32, so it is computed bit by bit for each distinct word. 3988292384 is its reflected polynomial.
IMPORTANCE_SAMPLE = r"""
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
),
words AS (
    SELECT doc_id, is_target,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
),
spelled AS (
    SELECT word, flatten([[('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                          FOR byte IN regexp_extract_all(hex(encode(word)), '..')]) AS steps
    FROM (SELECT DISTINCT word FROM words)
),
hashed AS (
    SELECT word,
           xor(list_reduce(steps, lambda crc, step: xor(xor(crc, step) >> 1, (xor(crc, step) & 1) * 3988292384),
                           4294967295), 4294967295) % 10000 AS bucket
    FROM spelled
),
features AS (SELECT doc_id, is_target, bucket FROM words JOIN hashed USING (word)),
counts AS (SELECT bucket, count_if(NOT is_target) AS s, count_if(is_target) AS t FROM features GROUP BY bucket),
gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
),
scored AS (
    SELECT *, n_features >= 20 AS takes_part, ('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT AS draw,
           weight + floor(-1000 * ln(-ln((draw + 0.5::DOUBLE) / 4294967296)))::BIGINT AS score
    FROM weighed
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY takes_part DESC, score DESC, doc_id) AS place,
           count_if(takes_part) OVER () // 10 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= n_drawn THEN place END AS rank
FROM placed
"""
