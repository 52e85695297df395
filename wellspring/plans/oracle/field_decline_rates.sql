WITH produced AS (SELECT field_name, production_month, production_kbd, year(production_month) * 12 + month(production_month) AS m FROM field_store WHERE production_kbd > 0),
peaks AS (SELECT field_name, production_month AS peak_month, production_kbd AS peak_kbd, m AS peak FROM produced
          QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY production_kbd DESC, production_month DESC) = 1),
curves AS (
    SELECT field_name, peak_month, peak_kbd, count(*) AS months_fitted, max(m - peak) AS last,
           regr_slope(ln(CAST(production_kbd AS DOUBLE)), m - peak) AS slope, regr_intercept(ln(CAST(production_kbd AS DOUBLE)), m - peak) AS start
    FROM produced JOIN peaks USING (field_name) WHERE m >= peak GROUP BY field_name, peak_month, peak_kbd
)
SELECT field_name, peak_month, peak_kbd, months_fitted, CASE WHEN months_fitted > 1 THEN exp(12 * slope) END AS annual_factor,
       CASE WHEN months_fitted > 1 THEN exp(start + slope * (last + 12)) END AS forecast_kbd
FROM curves
