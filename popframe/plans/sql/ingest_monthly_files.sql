-- One wide row per key from its earliest-landed delivery (ties: lower
-- file_name, then lower line_no).
-- {cleaned_lines}
SELECT date, region, gender, counts[1] AS age_0, counts[2] AS age_1, counts[3] AS age_2, counts[4] AS age_3, counts[5] AS age_4, counts[6] AS age_5, counts[7] AS age_6, counts[8] AS age_7, counts[9] AS age_8, counts[10] AS age_9, counts[11] AS age_10, counts[12] AS age_11, counts[13] AS age_12, counts[14] AS age_13, counts[15] AS age_14, counts[16] AS age_15, counts[17] AS age_16, counts[18] AS age_17, counts[19] AS age_18, counts[20] AS age_19, counts[21] AS age_20, counts[22] AS age_21, counts[23] AS age_22, counts[24] AS age_23, counts[25] AS age_24, counts[26] AS age_25, counts[27] AS age_26, counts[28] AS age_27, counts[29] AS age_28, counts[30] AS age_29, counts[31] AS age_30, counts[32] AS age_31, counts[33] AS age_32, counts[34] AS age_33, counts[35] AS age_34, counts[36] AS age_35, counts[37] AS age_36, counts[38] AS age_37, counts[39] AS age_38, counts[40] AS age_39, counts[41] AS age_40, counts[42] AS age_41, counts[43] AS age_42, counts[44] AS age_43, counts[45] AS age_44, counts[46] AS age_45, counts[47] AS age_46, counts[48] AS age_47, counts[49] AS age_48, counts[50] AS age_49, counts[51] AS age_50, counts[52] AS age_51, counts[53] AS age_52, counts[54] AS age_53, counts[55] AS age_54, counts[56] AS age_55, counts[57] AS age_56, counts[58] AS age_57, counts[59] AS age_58, counts[60] AS age_59, counts[61] AS age_60, counts[62] AS age_61, counts[63] AS age_62, counts[64] AS age_63, counts[65] AS age_64, counts[66] AS age_65, counts[67] AS age_66, counts[68] AS age_67, counts[69] AS age_68, counts[70] AS age_69, counts[71] AS age_70, counts[72] AS age_71, counts[73] AS age_72, counts[74] AS age_73, counts[75] AS age_74, counts[76] AS age_75, counts[77] AS age_76, counts[78] AS age_77, counts[79] AS age_78, counts[80] AS age_79, counts[81] AS age_80, counts[82] AS age_81, counts[83] AS age_82, counts[84] AS age_83, counts[85] AS age_84, counts[86] AS age_85, counts[87] AS age_86, counts[88] AS age_87, counts[89] AS age_88, counts[90] AS age_89, counts[91] AS age_90, counts[92] AS age_91, counts[93] AS age_92, counts[94] AS age_93, counts[95] AS age_94, counts[96] AS age_95, counts[97] AS age_96, counts[98] AS age_97, counts[99] AS age_98, counts[100] AS age_99, counts[101] AS age_100 FROM resolved
