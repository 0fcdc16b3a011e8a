SELECT kind, user_id, status_id FROM feed_notices UNION SELECT kind, user_id, status_id FROM topic_notices
