SELECT doc_id, [lower(run) FOR run IN regexp_extract_all(text, '[A-Za-z]+')] AS tokens FROM motions
