SELECT sk_id_curr, organization_type,
       CASE WHEN regexp_matches(organization_type, '^(Business|Trade|Industry|Transport)')
                THEN regexp_extract(organization_type, '^(Business|Trade|Industry|Transport)')
            WHEN organization_type = 'Emergency' THEN 'Medicine'
            WHEN organization_type IN ('Security Ministries', 'Police', 'Military')
                THEN 'Government'
            WHEN organization_type IN ('University', 'School', 'Kindergarten', 'Culture')
                THEN 'Education'
            WHEN organization_type IN ('Construction', 'Realtor') THEN 'Housing'
            WHEN organization_type IN ('Restaurant', 'Hotel') THEN 'Hotel_Restaurant'
            WHEN organization_type IN ('Services', 'Cleaning') THEN 'Services_Cleaning'
            WHEN organization_type IN ('Insurance', 'Legal Services', 'Security')
                THEN 'Insurance_Legal_Services_Security'
            WHEN organization_type = 'Telecom' THEN 'Mobile'
            WHEN organization_type IN ('Advertising', 'Religion') THEN 'Other'
            ELSE organization_type END AS organization_type_red
FROM applications
