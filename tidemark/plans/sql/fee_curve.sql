SELECT
    to_json(
        struct_pack(fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee)
    )::VARCHAR AS curve_json,
    [fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee] AS curve,
    [
        fastest_fee::BIGINT - half_hour_fee, half_hour_fee::BIGINT - hour_fee,
        hour_fee::BIGINT - economy_fee, economy_fee::BIGINT - minimum_fee
    ] AS drops,
    list_min(drops) >= 0 AS is_ordered,
    list_reverse_sort(curve) AS sorted_curve,
    count(*) AS samples
FROM fee_samples
WHERE COLUMNS('_fee') IS NOT NULL
GROUP BY fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee
