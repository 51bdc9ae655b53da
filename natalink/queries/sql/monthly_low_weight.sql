-- The low-weight rate per year and month of sending, in UTC.
SELECT anio, strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m') AS sent_month,
    count(*) AS n_births, sum(bajo_peso)::BIGINT AS n_low, avg(bajo_peso) AS low_rate
FROM {low_weight_label} JOIN deliveries USING (row_no, anio)
GROUP BY ALL
