WITH {{corpus}}
SELECT comment_id, label, {{split}} AS split FROM corpus
