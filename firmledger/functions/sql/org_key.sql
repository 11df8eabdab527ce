-- An expression: org_sk for the column "tin".
list_transform([sha1(unhex(repeat('0', 32)) || encode(tin))], lambda digest: ${uuid_from_digest})[1]
