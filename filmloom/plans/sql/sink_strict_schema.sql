-- uses: checked_messages
SELECT seq_no, index_name, doc_id, verdict FROM checked_messages
