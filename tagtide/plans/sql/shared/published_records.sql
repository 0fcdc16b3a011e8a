-- needs: deliveries
SELECT status_id, received_at, array_to_string([coalesce(field, 'null') FOR field IN [
           status_id::VARCHAR, text, favorite_count::VARCHAR, retweet_count::VARCHAR,
           'GeoLocation{latitude=' || geo.latitude || ', longitude=' || geo.longitude || '}',
           lang, strftime(created_at, '%a %b %d %H:%M:%S UTC %Y'),
           coalesce(in_reply_to_status_id, -1)::VARCHAR, coalesce(in_reply_to_user_id, -1)::VARCHAR,
           user_id::VARCHAR, author.name, author.description, author.url, author.location,
           author.followers_count::VARCHAR, author.friends_count::VARCHAR, author.favourites_count::VARCHAR,
           author.statuses_count::VARCHAR, strftime(timezone('UTC', author.created_at), '%a %b %d %H:%M:%S UTC %Y')
       ]], ' !& ') AS payload
FROM deliveries
WHERE len(tracked) > 0
