SELECT dataset, pair[1] AS dimension, pair[2] AS code, pair[3] AS label
FROM ${staged_rows}, unnest([
    ['measure', measure_code, measure_label],
    ['employment_size', employment_size_code, employment_size_label],
    ['innovation_status', innovation_status_code, innovation_status_label],
    ['price_adjustment', price_adjustment_code, price_adjustment_label],
    ['sex', sex_code, sex_label],
    ['age', age_code, age_label],
    ['adjustment_type', adjustment_type_code, adjustment_type_label],
    ['industry', industry_code, industry_label],
    ['region', region_code, region_label],
    ['freq', freq_code, freq_label]
]) AS pairs(pair)
