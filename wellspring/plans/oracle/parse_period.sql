SELECT line_id, period, {{period:period}} AS period_date FROM series_rows
