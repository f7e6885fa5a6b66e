WITH {{corpus}},
train AS (SELECT * FROM corpus WHERE {{split}} = 'train'),
ft AS (SELECT comment_id, unnest({{filtered_tokens}}) AS token FROM train),
toks AS (SELECT DISTINCT token FROM ft),
{{token_buckets}},
dfreq AS (SELECT bucket, count(DISTINCT comment_id) AS doc_freq FROM ft JOIN bucketed USING (token) GROUP BY bucket),
n AS (SELECT count(*) AS n FROM train)
SELECT b.i::INTEGER AS bucket, coalesce(d.doc_freq, 0) AS doc_freq,
       ln((n.n::DOUBLE + 1.0) / (coalesce(d.doc_freq, 0)::DOUBLE + 1.0)) AS idf
FROM range(20000) b(i) LEFT JOIN dfreq d ON d.bucket = b.i CROSS JOIN n
