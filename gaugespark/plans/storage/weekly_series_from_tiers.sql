-- uses: resample_calendar
SELECT * EXCLUDE (resample_code) FROM resample_calendar WHERE resample_code = 'W'
