"""DuckDB reference queries for the expected output of the simpler image jobs."""

_IMAGES = """
images AS (SELECT *, hex(pixels) AS digits FROM image_batches WHERE octet_length(pixels) = 3072),
bytes AS (
    SELECT image_id, place // 1024 AS channel, place % 1024 AS pixel, pair, CAST('0x' || pair AS INTEGER) AS value
    FROM (SELECT image_id, unnest(range(3072)) AS place, unnest(regexp_extract_all(digits, '..')) AS pair FROM images)
)"""

LOADED_IMAGES = f"""
WITH {_IMAGES}
SELECT batch_file, CAST(row_number() OVER (PARTITION BY batch_file ORDER BY image_id) - 1 AS INTEGER) AS batch_offset,
    CASE WHEN starts_with(batch_file, 'test') THEN 'test' ELSE 'train' END AS side, class_id, class_name, pixels_last
FROM images
JOIN (
    SELECT image_id, unhex(string_agg(pair, '' ORDER BY pixel, channel)) AS pixels_last FROM bytes GROUP BY image_id
) USING (image_id)
LEFT JOIN image_classes USING (class_id)"""

GREY_VALUES = f"""
WITH {_IMAGES}
SELECT image_id, list(CAST(mean AS FLOAT) ORDER BY pixel) AS grey
FROM (SELECT image_id, pixel, avg(value) AS mean FROM bytes GROUP BY image_id, pixel) GROUP BY image_id"""

NORMALIZED_TENSORS = f"""
WITH {_IMAGES}
SELECT image_id, list(
    CAST((value / 255 - [0.485, 0.456, 0.406][channel + 1]) / [0.229, 0.224, 0.225][channel + 1] AS FLOAT)
    ORDER BY channel, pixel
) AS tensor
FROM bytes GROUP BY image_id"""
