-- needs: windowed_posts
SELECT window_start, window_end, count(*) AS count, min(followers_count) AS min_followers,
       max(followers_count) AS max_followers, sum(followers_count)::BIGINT AS reach
FROM windowed_posts
WHERE contains(lang, 'en') AND contains(text, 'big data') AND followers_count > 100
GROUP BY ALL
