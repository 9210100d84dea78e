-- uses: ad_signals
WITH sized AS (
    SELECT * EXCLUDE (signal_type, signal_label, signal_priority)
             RENAME (revenue_opportunity_60d AS pricing_revenue_opportunity_60d),
           0.08::DOUBLE AS target_tacos, target_tacos * greatest(current_revenue_60d, 0) AS target_ads_spend_60d,
           greatest(target_ads_spend_60d - ads_spend_60d, 0) AS additional_ads_spend_60d,
           if(roas IS NULL, NULL, least(roas, 5) / 2) AS conservative_roas,
           if(roas >= 3 AND tacos < 0.08, additional_ads_spend_60d * conservative_roas, 0)
               AS ads_revenue_opportunity_60d,
           if(roas >= 3 AND tacos < 0.08, 'ads_expansion',
              if(ads_spend_60d = 0, 'no_ads_data', 'no_ads_expansion_opportunity')) AS ads_opportunity_type
    FROM ad_signals
)
FROM sized JOIN (VALUES
    ('ads_expansion', 'Estimated ads expansion opportunity'),
    ('no_ads_data', 'No ads data'),
    ('no_ads_expansion_opportunity', 'No clear ads expansion opportunity')
) labels (ads_opportunity_type, ads_opportunity_label) USING (ads_opportunity_type)
