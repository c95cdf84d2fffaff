{{known_terms}},
evidence AS (SELECT * FROM known),
{{mixes}}
