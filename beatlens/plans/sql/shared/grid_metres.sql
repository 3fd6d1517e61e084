-- The national grid x and y of each distinct longitude and latitude of the input that is in range.
WITH geocentric AS (
    SELECT DISTINCT longitude, latitude, radians(latitude) AS phi,
        1 - (6356752.314245e0 / 6378137) ^ 2 AS wgs_e2,
        6378137 / sqrt(1 - wgs_e2 * sin(phi) ^ 2) AS radius,
        radius * cos(phi) * cos(radians(longitude)) AS gx,
        radius * cos(phi) * sin(radians(longitude)) AS gy,
        radius * (1 - wgs_e2) * sin(phi) AS gz
    FROM $input
    WHERE longitude BETWEEN -9 AND 2 AND latitude BETWEEN 49 AND 61
), shifted AS (
    SELECT longitude, latitude, 6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS f0,
        -446.448 + gx * 1.0000204894 + radians((0.8421 * gy - 0.2470 * gz) / 3600) AS hx,
        125.157 + gy * 1.0000204894 + radians((0.1502 * gz - 0.8421 * gx) / 3600) AS hy,
        -542.060 + gz * 1.0000204894 + radians((0.2470 * gx - 0.1502 * gy) / 3600) AS hz
    FROM geocentric
), guessed AS (
    SELECT *, 1 - (b / a) ^ 2 AS e2, (a - b) / (a + b) AS n, sqrt(hx ^ 2 + hy ^ 2) AS p,
        atan2(hy, hx) + radians(2) AS l
    FROM shifted
), iterated AS (
    SELECT *, list_reduce([1, 2, 3, 4, 5]::DOUBLE[],
        lambda f, step: atan2(hz + e2 * sin(f) * a / sqrt(1 - e2 * sin(f) ^ 2), p),
        atan2(hz, p * (1 - e2))) AS phi
    FROM guessed
), terms AS (
    SELECT *, sin(phi) AS s, cos(phi) AS c, tan(phi) AS t, phi - radians(49) AS d,
        phi + radians(49) AS m, a * f0 / sqrt(1 - e2 * s ^ 2) AS nu,
        (1 - e2 * s ^ 2) / (1 - e2) - 1 AS eta2
    FROM iterated
)
SELECT longitude, latitude,
    400000 + nu * c * l + nu / 6 * c ^ 3 * (eta2 + 1 - t ^ 2) * l ^ 3
        + nu / 120 * c ^ 5 * (5 - 18 * t ^ 2 + t ^ 4 + 14 * eta2 - 58 * t ^ 2 * eta2) * l ^ 5 AS x,
    -100000 + b * f0 * ((1 + n + 1.25 * n ^ 2 + 1.25 * n ^ 3) * d
            - (3 * n + 3 * n ^ 2 + 2.625 * n ^ 3) * sin(d) * cos(m)
            + 1.875 * (n ^ 2 + n ^ 3) * sin(2 * d) * cos(2 * m)
            - 35 / 24 * n ^ 3 * sin(3 * d) * cos(3 * m))
        + nu / 2 * s * c * l ^ 2 + nu / 24 * s * c ^ 3 * (5 - t ^ 2 + 9 * eta2) * l ^ 4
        + nu / 720 * s * c ^ 5 * (61 - 58 * t ^ 2 + t ^ 4) * l ^ 6 AS y
FROM terms
