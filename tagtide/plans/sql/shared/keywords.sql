-- needs: keyword_entries
SELECT DISTINCT keyword FROM keyword_entries
