WITH rulings AS (
  SELECT comment_id, arg_max(decision, (decided_at, decision_id)) AS ruling
  FROM moderator_decisions WHERE decision IN ('toxic', 'normal') GROUP BY comment_id
), feedback AS (
  SELECT DISTINCT comment_id, content, CASE WHEN ruling = 'toxic' THEN 1 ELSE 0 END AS label
  FROM comment_feed JOIN rulings USING (comment_id) WHERE content IS NOT NULL
)
SELECT comment_id, content, label FROM feedback
UNION ALL
SELECT DISTINCT comment_id, content, label FROM labelled_comments
WHERE content IS NOT NULL AND label IS NOT NULL AND comment_id NOT IN (SELECT comment_id FROM feedback)
