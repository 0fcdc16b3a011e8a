SELECT DISTINCT post.status_id AS post_id, post.user_id AS post_user_id, reply.status_id AS reply_id,
       reply.user_id AS reply_user_id, (epoch_us(reply.created_at) - epoch_us(post.created_at)) // 1000 AS delay_ms
FROM statuses post JOIN statuses reply ON reply.in_reply_to_status_id = post.status_id
WHERE reply.created_at BETWEEN post.created_at AND post.created_at + INTERVAL 7 MINUTE
