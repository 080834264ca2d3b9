-- Every delivered file with its encoding and its text.
SELECT
    f.*,
    CASE
        WHEN as_utf8 IS NULL THEN 'windows-1252'
        WHEN starts_with(as_utf8, chr(65279)) THEN 'utf-8-bom'
        ELSE 'utf-8'
    END AS source_encoding,
    CASE source_encoding
        WHEN 'utf-8' THEN as_utf8
        WHEN 'utf-8-bom' THEN substr(as_utf8, 2)
        ELSE array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda byte: characters[('0x' || byte)::INT + 1]
        ), '')
    END AS text
FROM (SELECT *, try(decode(content)) AS as_utf8 FROM extract_files) f, @query(windows_1252)
