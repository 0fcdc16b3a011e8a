-- needs: deliveries keyword_entries
SELECT file_name, status_id, received_at, array_to_string(list_sort(list_intersect(tags, listed)), ',') AS matched
FROM deliveries
JOIN (SELECT file_name, list(DISTINCT keyword) AS listed FROM keyword_entries GROUP BY 1) ON list_has_any(tags, listed)
