-- uses: checked_messages
SELECT seq_no, index_name, doc_id, verdict, doc,
       EXISTS (FROM checked_messages later
               WHERE later.verdict = 'ok' AND later.index_name = m.index_name
                 AND later.doc_id = m.doc_id AND later.seq_no > m.seq_no) AS superseded
FROM checked_messages m WHERE verdict != 'ok'
