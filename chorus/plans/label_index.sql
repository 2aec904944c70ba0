SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, count(*) AS n_docs
FROM topic_corpus GROUP BY label
