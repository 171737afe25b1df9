"""DuckDB SQL equivalents of the queries in `fitloom.plans.text_features` that use no hashing or approximation."""

from fitloom.plans.inputs_sql import MESSAGES_CTE

_TERM_CTES = f"""{MESSAGES_CTE},
documents AS MATERIALIZED (SELECT *, row_number() OVER () AS document FROM messages),
postings AS (
    SELECT document, tweet_id, author_id, label, term, count(*) AS tf
    FROM (SELECT document, tweet_id, author_id, label, unnest(words) AS term FROM documents)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, sum(tf)::BIGINT AS term_count, count(*) AS doc_freq,
           ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
    FROM postings
    GROUP BY term
)"""

TOKENS = f"WITH {MESSAGES_CTE} SELECT tweet_id, words, len(words)::INT AS n_tokens FROM messages"

VOCABULARY = f"WITH {_TERM_CTES} SELECT * FROM vocabulary"

EXACT_TFIDF = f"""
WITH {_TERM_CTES}
SELECT tweet_id, term, tf::INT AS tf, tf * idf AS tfidf FROM postings JOIN vocabulary USING (term)"""

TERM_CORRELATIONS = f"""
WITH {_TERM_CTES}, shares AS (
    SELECT term, count(*) AS doc_freq, count(*) FILTER (label = 1) AS n_positive,
           count(*) / (SELECT count(*) FROM documents) AS p_term,
           sum(label) / (SELECT count(*) FROM documents) AS p_both,
           (SELECT avg(label) FROM documents) AS p_label
    FROM postings
    GROUP BY term
)
SELECT term, doc_freq, n_positive,
       (p_both - p_term * p_label) / nullif(sqrt(p_term * (1 - p_term) * p_label * (1 - p_label)), 0)
           AS correlation
FROM shares"""

AUTHOR_TOP_TERMS = f"""
WITH {_TERM_CTES}, weighted AS (
    SELECT author_id, term, sum(tf)::BIGINT AS term_count, sum(tf) * idf AS tfidf
    FROM postings JOIN vocabulary USING (term)
    WHERE term <> ''
    GROUP BY author_id, term, idf
)
SELECT author_id, row_number() OVER (PARTITION BY author_id ORDER BY tfidf DESC, term)::INT AS place,
       term, term_count, tfidf
FROM weighted
QUALIFY place <= 3"""
