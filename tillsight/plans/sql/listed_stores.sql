SELECT * FROM business_unit
WHERE but_num_business_unit IN (787, 1067, 2708, 1944, 1094, 2444, 2426, 580, 2556, 440, 441, 2770, 775, 2635, 2670, 2671, 2627, 770, 2668, 978, 2776, 2698, 404, 745, 2857)
