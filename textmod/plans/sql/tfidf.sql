WITH {{corpus}},
ft AS (SELECT comment_id, {{split}} AS side, unnest({{filtered_tokens}}) AS token FROM corpus),
toks AS (SELECT DISTINCT token FROM ft),
{{token_buckets}},
tf AS (SELECT comment_id, side, bucket, count(*)::DOUBLE AS tf FROM ft JOIN bucketed USING (token) GROUP BY 1, 2, 3),
n AS (SELECT count(*) AS n FROM corpus WHERE {{split}} = 'train'),
dfreq AS (SELECT bucket, count(*) AS doc_freq FROM tf WHERE side = 'train' GROUP BY bucket),
idf AS (
  SELECT b.i AS bucket, ln((n.n::DOUBLE + 1.0) / (coalesce(d.doc_freq, 0)::DOUBLE + 1.0)) AS idf
  FROM range(20000) b(i) LEFT JOIN dfreq d ON d.bucket = b.i CROSS JOIN n
)
SELECT comment_id, tf.bucket::INTEGER AS bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)
