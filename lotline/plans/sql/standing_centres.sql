-- The agreed clusters, in scaled latitude (a), longitude (b) and age (c).
SELECT cluster, a::DOUBLE AS a, b::DOUBLE AS b, c::DOUBLE AS c
FROM (
    VALUES (0, 0.5, 0.5, 0.6), (1, 0.2, 0.8, 0.3), (2, 0.6, 0.2, 0.3), (3, 0.9, 0.6, 0.2)
) centres(cluster, a, b, c)
