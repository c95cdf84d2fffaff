SELECT page_id,
       replace(regexp_replace(html, '<[^>]+>', '', 'g'), chr(160), '') AS text,
       replace(regexp_replace(html, '<[^>]+>', ' ', 'g'), chr(160), ' ') AS spaced_text
FROM pages
