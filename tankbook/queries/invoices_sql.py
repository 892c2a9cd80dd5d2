"""SQL equivalents of the inbox queries that do not require XML parsing."""

PENDING_FILES = """
WITH listings AS (
    SELECT * FROM inbox_folders QUALIFY entry_id = min(entry_id) OVER (PARTITION BY folder)
), files AS (
    SELECT file_path, octet_length(content) AS byte_count, string_split(file_path, '/') AS parts
    FROM invoice_files WHERE file_path LIKE '%/%.xml'
)
SELECT file_path, entry_id, station_id, if(kind = 'venta', 'venta', 'compra') AS kind,
       parts[-1] AS file_name, byte_count
FROM files JOIN listings ON folder = array_to_string(parts[:-2], '/')
"""
