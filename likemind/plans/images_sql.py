"""DuckDB reference queries for the jobs in :mod:`likemind.plans.images`."""

_PIXELS_IN_RANGE_EXPR = (
    "len(list_filter(pixels, lambda x: x BETWEEN 0 AND 255)) = len(pixels)"
)
VALID_IMAGES_CTE = f"""
sound AS MATERIALIZED (
    SELECT image_id, split_name, class_id, list_transform(pixels, lambda x: x::DOUBLE / 255) AS v FROM labelled_images
    WHERE height = 32 AND width = 32 AND channels = 3 AND len(pixels) = 3072 AND {_PIXELS_IN_RANGE_EXPR}
)"""
_SCORED_IMAGES_CTE = f"""{VALID_IMAGES_CTE},
scores AS (
    SELECT image_id, c.class_id, class_name, bias::DOUBLE + list_dot_product(v, weights::DOUBLE[]) AS score
    FROM sound, image_classes c
),
shares AS (SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY image_id) AS share FROM scores),
scored AS (
    SELECT image_id, list(share ORDER BY class_id) AS probabilities,
           first(class_id ORDER BY round(score, 9) DESC, class_id) AS predicted_id,
           first(class_name ORDER BY round(score, 9) DESC, class_id) AS predicted_name
    FROM shares GROUP BY image_id
)"""

IMAGE_DATASET_PROFILE = f"""
SELECT split_name, height, width, channels, count(*) AS n_images, count(DISTINCT class_id) AS n_classes,
       count(*) - count(class_id) AS n_unlabelled,
       count(*) - count(*) FILTER (len(pixels) = height::HUGEINT * width * channels AND {_PIXELS_IN_RANGE_EXPR}) AS n_malformed,
       min(list_min(pixels))::INT AS min_pixel, max(list_max(pixels))::INT AS max_pixel
FROM labelled_images GROUP BY ALL"""

IMAGE_TENSOR_PREPARATION = f"""
WITH {VALID_IMAGES_CTE},
encodings AS (
    SELECT a.class_id, list((a.class_id = b.class_id)::INT ORDER BY b.class_id) AS one_hot
    FROM image_classes a, image_classes b GROUP BY a.class_id
)
SELECT image_id, split_name, v::FLOAT[] AS scaled, one_hot FROM sound LEFT JOIN encodings USING (class_id)"""

IMAGE_BATCH_INFERENCE = f"""
WITH {_SCORED_IMAGES_CTE}
SELECT image_id, probabilities, predicted_id, predicted_name FROM labelled_images LEFT JOIN scored USING (image_id)"""

IMAGE_SAVED_MODEL_REPORT = f"""
WITH {_SCORED_IMAGES_CTE},
tested AS (
    SELECT class_id AS true_id, predicted_id FROM sound JOIN scored USING (image_id)
    WHERE split_name = 'test' AND class_id IN (SELECT class_id FROM image_classes)
)
SELECT class_id, class_name, count(*) FILTER (true_id = class_id) AS support,
       count(*) FILTER (predicted_id = class_id) AS n_predicted,
       count(*) FILTER (true_id = class_id AND predicted_id = class_id) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS "precision", n_correct / greatest(support, 1) AS recall,
       2 * n_correct / greatest(support + n_predicted, 1) AS f1
FROM image_classes LEFT JOIN tested ON true GROUP BY class_id, class_name"""
