WITH {{corpus}},
counts AS (SELECT label, count(*) AS n FROM corpus GROUP BY label)
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label::VARCHAR) - 1)::DOUBLE AS label_index FROM counts
