-- uses: generate_holidays
SELECT holiday_date, holiday_name, region, is_nationwide FROM generate_holidays
