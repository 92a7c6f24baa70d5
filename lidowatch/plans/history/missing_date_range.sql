-- uses: shift_day
SELECT *, (end_day - start_day + 1)::INTEGER AS days FROM shift_day WHERE start_day <= end_day
