-- needs: keywords newest_documents
WITH uses AS (
    SELECT tweet_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}_]+'))) AS term FROM newest_documents
), lengths AS (
    SELECT tweet_id, count(*) AS l, avg(count(*)) OVER () AS a, count(*) OVER () AS posts FROM uses GROUP BY tweet_id
), postings AS (
    SELECT tweet_id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n FROM uses GROUP BY tweet_id, term
), sought AS (
    SELECT DISTINCT search_text, lower(unnest(regexp_extract_all(search_text, '[\p{L}\p{M}\p{Nd}_]+'))) AS term
    FROM (SELECT keyword AS search_text FROM keywords UNION VALUES ('big data'), ('artificial intelligence'))
), scores AS (
    SELECT search_text, tweet_id,
           sum(ln(1 + (posts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
    FROM sought JOIN postings USING (term) JOIN lengths USING (tweet_id)
    GROUP BY ALL
)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(score, 6) DESC, tweet_id)::INTEGER AS rank_no,
       tweet_id, score, count(*) OVER (PARTITION BY search_text) AS total_hits
FROM scores
QUALIFY rank_no <= 10
