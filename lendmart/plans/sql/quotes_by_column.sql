-- Reads quotes (..., column_name, quote) and gives the layout of the daily rate table.
PIVOT quotes ON column_name IN (
    aud_to_usd, aud_twi_index, aud_to_cny, aud_to_jpy, aud_to_eur, aud_to_krw, aud_to_gbp, aud_to_sgd, aud_to_inr,
    aud_to_thb, aud_to_nzd, aud_to_twd, aud_to_myr, aud_to_idr, aud_to_vnd, aud_to_aed, aud_to_pgk, aud_to_hkd,
    aud_to_cad, aud_to_zar, aud_to_chf, aud_to_php, aud_to_sdr
) USING max(quote)
