-- National values in US and international dollars.
SELECT DISTINCT iso3c, commodity, year, value_lcu, value_lcu / lcu_per_usd AS value_usd,
       value_lcu / ppp_lcu_per_intl AS value_intl
FROM national_values
