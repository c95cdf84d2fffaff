WITH RECURSIVE {{motion_mixes}}
SELECT doc_id, topic, n_known, share FROM mixes
