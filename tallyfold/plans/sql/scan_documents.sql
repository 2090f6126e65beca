-- Whole files with CRLF and lone CR turned into LF and one final LF removed.
SELECT file_id, path, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS text
FROM text_files WHERE content IS NOT NULL
