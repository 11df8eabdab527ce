-- An expression: the version 5 UUID for the hexadecimal SHA-1 in the column "digest".
digest[1:8] || '-' || digest[9:12] || '-5' || digest[14:16] || '-'
    || printf('%x', 8 + ('0x' || digest[17])::INT % 4) || digest[18:20] || '-' || digest[21:32]
