WITH {{corpus}}
SELECT comment_id,
       CASE WHEN ('0x' || substr(md5('42:' || {{normalized}}), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM corpus
