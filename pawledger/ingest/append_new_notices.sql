SELECT * FROM ({{stream_page_ingest}}) ANTI JOIN notices USING (desertionno)
