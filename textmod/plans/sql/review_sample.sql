WITH live AS (
  SELECT comment_id, max_by(hate_probability, struct_pack(scored_at, verdict_id)) AS hate_probability
  FROM feed_verdicts WHERE hate_probability IS NOT NULL GROUP BY comment_id
), drawn AS (
  SELECT comment_id, content, hate_probability, greatest(hate_probability, 0.01) AS w,
         greatest(hate_probability, 0.01) / ((('0x' || substr(md5('review:42:' || comment_id), 1, 8))::BIGINT + 1) / 4294967296) AS priority
  FROM (SELECT DISTINCT ON (comment_id) comment_id, content FROM comment_feed WHERE content IS NOT NULL) JOIN live USING (comment_id)
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY priority DESC, comment_id) AS place FROM drawn
)
SELECT comment_id, content, hate_probability,
       greatest(1.0, coalesce((SELECT priority FROM ranked WHERE place = 501), 0) / w) AS stands_for
FROM ranked WHERE place <= 500
