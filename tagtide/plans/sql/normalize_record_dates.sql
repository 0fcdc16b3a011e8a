-- needs: records
SELECT partition_id, log_offset, created_at, strftime(created_at, '%B %d %Y, %H:%M:%S.%g') AS created_display,
       user_created_at, strftime(user_created_at, '%B %d %Y, %H:%M:%S.%g') AS user_created_display
FROM records
