SELECT
    file_id, source_encoding,
    strlen(text) AS utf8_bytes,
    sha256(text) AS utf8_sha256,
    encode(text) <> content AS corrected
FROM @query(file_texts)
