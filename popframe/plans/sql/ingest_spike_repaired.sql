-- Resolved rows with every spike (k = 5, min_jump = 50) replaced by the mean of
-- its neighbouring months rounded half up; n_repaired counts changed ages.
-- {cleaned_lines}
, series AS (
    SELECT date, region, gender, unnest(range(0, 101)) AS age, unnest(counts) AS v FROM resolved
),
nb AS (
    SELECT *, lag(v) OVER w AS p, lead(v) OVER w AS n
    FROM series WINDOW w AS (PARTITION BY region, gender, age ORDER BY date)
),
fixed AS (
    SELECT date, region, gender, age, v,
           CASE WHEN p IS NOT NULL AND n IS NOT NULL AND p > 0 AND n > 0
                     AND (v > 5 * greatest(p, n) OR 5 * v < least(p, n))
                     AND abs(2 * v - (p + n)) >= 100
                THEN (p + n + 1) // 2 ELSE v END AS v2
    FROM nb
),
rows AS (
    SELECT date, region, gender, list(v2 ORDER BY age) AS v2,
           CAST(count(*) FILTER (WHERE v2 <> v) AS INTEGER) AS n_repaired
    FROM fixed GROUP BY date, region, gender
)
SELECT date, region, gender, v2[1] AS age_0, v2[2] AS age_1, v2[3] AS age_2, v2[4] AS age_3, v2[5] AS age_4, v2[6] AS age_5, v2[7] AS age_6, v2[8] AS age_7, v2[9] AS age_8, v2[10] AS age_9, v2[11] AS age_10, v2[12] AS age_11, v2[13] AS age_12, v2[14] AS age_13, v2[15] AS age_14, v2[16] AS age_15, v2[17] AS age_16, v2[18] AS age_17, v2[19] AS age_18, v2[20] AS age_19, v2[21] AS age_20, v2[22] AS age_21, v2[23] AS age_22, v2[24] AS age_23, v2[25] AS age_24, v2[26] AS age_25, v2[27] AS age_26, v2[28] AS age_27, v2[29] AS age_28, v2[30] AS age_29, v2[31] AS age_30, v2[32] AS age_31, v2[33] AS age_32, v2[34] AS age_33, v2[35] AS age_34, v2[36] AS age_35, v2[37] AS age_36, v2[38] AS age_37, v2[39] AS age_38, v2[40] AS age_39, v2[41] AS age_40, v2[42] AS age_41, v2[43] AS age_42, v2[44] AS age_43, v2[45] AS age_44, v2[46] AS age_45, v2[47] AS age_46, v2[48] AS age_47, v2[49] AS age_48, v2[50] AS age_49, v2[51] AS age_50, v2[52] AS age_51, v2[53] AS age_52, v2[54] AS age_53, v2[55] AS age_54, v2[56] AS age_55, v2[57] AS age_56, v2[58] AS age_57, v2[59] AS age_58, v2[60] AS age_59, v2[61] AS age_60, v2[62] AS age_61, v2[63] AS age_62, v2[64] AS age_63, v2[65] AS age_64, v2[66] AS age_65, v2[67] AS age_66, v2[68] AS age_67, v2[69] AS age_68, v2[70] AS age_69, v2[71] AS age_70, v2[72] AS age_71, v2[73] AS age_72, v2[74] AS age_73, v2[75] AS age_74, v2[76] AS age_75, v2[77] AS age_76, v2[78] AS age_77, v2[79] AS age_78, v2[80] AS age_79, v2[81] AS age_80, v2[82] AS age_81, v2[83] AS age_82, v2[84] AS age_83, v2[85] AS age_84, v2[86] AS age_85, v2[87] AS age_86, v2[88] AS age_87, v2[89] AS age_88, v2[90] AS age_89, v2[91] AS age_90, v2[92] AS age_91, v2[93] AS age_92, v2[94] AS age_93, v2[95] AS age_94, v2[96] AS age_95, v2[97] AS age_96, v2[98] AS age_97, v2[99] AS age_98, v2[100] AS age_99, v2[101] AS age_100, n_repaired FROM rows
