-- uses: sample_file_rows
WITH named AS (
    SELECT site_id, pos, cells[1] AS day, cells[2] AS focus_temp_c, cells[3] AS focus_ecoli,
           cells[4] AS focus_enterococci, cells[5] AS cyano_observed, cells[6] AS microcystins_ug_l,
           cells[7] AS ref1_temp_c, cells[8] AS ref1_ecoli, cells[9] AS ref1_enterococci,
           cells[10] AS ref2_temp_c, cells[11] AS ref2_ecoli, cells[12] AS ref2_enterococci,
           cells[13] AS ref3_temp_c, cells[14] AS ref3_ecoli, cells[15] AS ref3_enterococci,
           cells[16] AS notes
    FROM sample_file_rows WHERE pos > 0
)
SELECT site_id, pos, coalesce(COLUMNS(* EXCLUDE (site_id, pos)), '') FROM named
