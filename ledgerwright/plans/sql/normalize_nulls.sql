SELECT * REPLACE (
    if(isnan(base_amount), NULL, base_amount) AS base_amount,
    if(isnan(fx_rate), NULL, fx_rate) AS fx_rate,
    if(isnan(usd_rate), NULL, usd_rate) AS usd_rate
)
FROM source_documents
